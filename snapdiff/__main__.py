"""Entry point for `python -m snapdiff` and for `spark-submit`."""

import sys

from snapdiff.cli import main

if __name__ == "__main__":
    sys.exit(main())
