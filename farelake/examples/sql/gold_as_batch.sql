$gold_of_messages
