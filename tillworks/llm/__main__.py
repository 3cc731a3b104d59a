"""Run ``python -m tillworks.llm``."""

import sys

from tillworks.cli import main
from tillworks.llm.commands import COMMANDS, COMMAND_GROUPS

if __name__ == "__main__":
    sys.exit(main(commands=COMMANDS, menus=COMMAND_GROUPS))
