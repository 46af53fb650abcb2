"""Entry point for ``python -m tablewarden``."""

import sys

from tablewarden.cli import main

sys.exit(main())
