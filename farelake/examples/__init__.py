"""Short, runnable examples that apply each building block to a full input table."""
