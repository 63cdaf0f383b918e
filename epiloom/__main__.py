"""CLI entry point. Run with ``python -m epiloom`` or pass this file to ``spark-submit``."""

import sys

from epiloom.cli import main

sys.exit(main())
