from stagetrace.cli import main

raise SystemExit(main())
