"""CLI entry point for `python -m tillstar` and spark-submit."""

import sys

from tillstar.cli import main

sys.exit(main())
