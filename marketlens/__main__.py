from marketlens.cli import main

main()
