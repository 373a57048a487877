"""CLI entry point for ``python -m callgram`` and ``spark-submit``."""

import sys

from callgram.cli import main

sys.exit(main())
