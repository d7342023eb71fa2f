"""Statistical models of ticket outcomes after submission."""
