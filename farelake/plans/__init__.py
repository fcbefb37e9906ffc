"""Business rules for trip data as lazy DataFrame plans, shared by batch and streaming jobs."""
