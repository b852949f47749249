from foldsmith.cli import main

main()
