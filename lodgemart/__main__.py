"""Entry point for ``python -m lodgemart`` and ``spark-submit``."""

import sys

from lodgemart.cli import main

if __name__ == "__main__":
    sys.exit(main())
