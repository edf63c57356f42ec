from adreport.llm.cli import main

main()
