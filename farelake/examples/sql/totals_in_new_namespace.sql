$gold_of_silver
