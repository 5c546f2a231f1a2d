from firmograph.cli import main

main()
