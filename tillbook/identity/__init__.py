"""Entity resolution for customers and cities across different ids and spellings."""
