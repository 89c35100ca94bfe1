"""Entry point for ``python -m cohortlens`` and ``spark-submit``."""

import sys

from cohortlens.cli import main

if __name__ == "__main__":
    sys.exit(main())
