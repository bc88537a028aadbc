"""Entry point for ``python -m signalsieve`` and ``spark-submit``."""

import sys

from signalsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
