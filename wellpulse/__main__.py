"""Entry point for ``python -m wellpulse`` and ``spark-submit``."""

import sys

from wellpulse.cli import main

if __name__ == "__main__":
    sys.exit(main())
