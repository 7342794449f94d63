from afterclick.cli import main

raise SystemExit(main())
