"""CLI entry point for `python -m feverline`."""

import sys

from feverline.cli import main

sys.exit(main())
