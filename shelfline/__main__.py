import sys

from shelfline.cli import main

sys.exit(main())
