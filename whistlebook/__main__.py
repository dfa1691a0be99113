"""CLI entry point for `python -m whistlebook` and `spark-submit whistlebook/__main__.py`."""

import sys

from whistlebook.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
