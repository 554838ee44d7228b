from saldora.cli import main

main()
