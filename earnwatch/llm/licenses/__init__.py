"""Detection of license texts and notices in documents."""
