"""Entry point for ``python -m kindred`` and for ``spark-submit``."""

import sys

from kindred.cli import main

if __name__ == "__main__":
    sys.exit(main())
