from flightops.cli import main

raise SystemExit(main())
