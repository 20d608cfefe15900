from listing_lake.cli import main

main()
