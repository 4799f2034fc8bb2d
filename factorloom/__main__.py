"""Entry point for ``python -m factorloom``."""

import sys

from factorloom.cli import main

sys.exit(main())
