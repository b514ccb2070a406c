"""Entry point for `python -m seamwise` and for spark-submit."""

import sys

from seamwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
