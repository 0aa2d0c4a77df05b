"""Entry point for ``python -m countinghouse`` and for ``spark-submit``."""

import sys

from countinghouse.cli import main

if __name__ == "__main__":
    sys.exit(main())
