from mastline.cli import main

main()
