"""Entry point for ``python -m millrace``. See ``millrace.cli``."""

import sys

from millrace.cli import main

sys.exit(main())
