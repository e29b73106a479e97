"""Load feeds into the warehouse and build the tables derived from those loads."""
