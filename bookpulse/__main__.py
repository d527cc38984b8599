"""``python -m bookpulse JOB --tables DIR``: run one job (see ``bookpulse.cli``)."""

import sys

from bookpulse.cli import main

sys.exit(main())
