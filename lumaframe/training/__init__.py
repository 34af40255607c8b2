"""Data-parallel training of networks: recipes, batch schedules, the trainer and run folders."""
