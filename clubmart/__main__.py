"""Entry point for ``python -m clubmart`` and for ``spark-submit``."""

import sys

from clubmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
