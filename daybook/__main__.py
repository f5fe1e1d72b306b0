"""Entry point for ``python -m daybook``."""

import sys

from daybook.cli import main

if __name__ == "__main__":
    sys.exit(main())
