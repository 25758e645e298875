from clubflow.cli import main

main()
