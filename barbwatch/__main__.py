from barbwatch.cli import main

raise SystemExit(main())
