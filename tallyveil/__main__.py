"""Entry point for ``python -m tallyveil`` and ``spark-submit``."""

import sys

from tallyveil.cli import main

sys.exit(main())
