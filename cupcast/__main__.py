from cupcast.cli import main

main()
