"""Entry point for ``python -m pricewright``."""

import sys

from pricewright.cli import main

sys.exit(main())
