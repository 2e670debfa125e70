"""Entry point for `python -m matchsieve`, which runs one job against a warehouse."""

import sys

from matchsieve.cli import main

sys.exit(main())
