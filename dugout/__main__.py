"""Entry point for ``python -m dugout`` and spark-submit."""

import sys

from dugout.cli import main

if __name__ == "__main__":
    sys.exit(main())
