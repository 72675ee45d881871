"""Entry point for ``python -m shopstrata`` and for ``spark-submit``."""

import sys

from shopstrata.cli import main

if __name__ == "__main__":
    sys.exit(main())
