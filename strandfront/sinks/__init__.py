"""Writers that commit output atomically, so readers never see partial results."""
