"""Models trained on word counts: frequency laws, genres, clusters and topics."""
