import sys

from setwright.cli import main

sys.exit(main())
