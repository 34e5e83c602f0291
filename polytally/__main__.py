import sys

from polytally.cli import main

sys.exit(main())
