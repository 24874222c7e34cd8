from claimworks.cli import main

main()
