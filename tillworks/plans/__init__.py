"""The shop's reports, implemented as DataFrame transformations.

All reports follow these conventions unless documented otherwise:

* Keys are case- and whitespace-sensitive. Null keys form one group and never match in joins.
* Rows are not deduplicated. Sums ignore nulls, and are null if there are no non-null values.
* Money is summed in whole cents; averages and prices are rounded half to even.
* An order time that is not a valid ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` is treated as null.
* Rankings sort null measures last and break ties by ascending key.
"""
