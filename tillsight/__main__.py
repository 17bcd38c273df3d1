"""``python -m tillsight JOB FOLDER OUTPUT``: run one folder job (see ``tillsight.cli``)."""

import sys

from tillsight.cli import main

sys.exit(main())
