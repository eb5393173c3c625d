from embergrid.cli import main

main()
