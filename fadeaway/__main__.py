from fadeaway.cli import main

main()
