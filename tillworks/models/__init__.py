"""Models trained on orders. Predictive models hold out the most recent data for testing."""
