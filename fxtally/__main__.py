from fxtally.cli import main

main()
