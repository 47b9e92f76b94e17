"""Entry point for ``python -m gamereach`` and ``spark-submit``."""

import sys

from gamereach.cli import main

sys.exit(main())
