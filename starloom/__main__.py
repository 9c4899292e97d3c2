"""CLI entry point for `python -m starloom`."""

import sys

from starloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
