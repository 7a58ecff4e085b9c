"""Entry point for `python -m wayline` and for `spark-submit`."""

import sys

from wayline.cli import main

if __name__ == "__main__":
    sys.exit(main())
