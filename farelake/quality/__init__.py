"""Feed and layer quality checks for malformed, missing, late or misspelled data and overcharges."""
