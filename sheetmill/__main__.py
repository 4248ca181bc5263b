"""CLI entry point for ``python -m sheetmill`` and ``spark-submit``."""

import sys

from sheetmill.cli import main

sys.exit(main())
