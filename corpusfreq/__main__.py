"""Entry point for ``python -m corpusfreq`` and ``spark-submit``."""

import sys

from corpusfreq.cli import main

if __name__ == "__main__":
    sys.exit(main())
