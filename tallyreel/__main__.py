from tallyreel.cli import main

main()
