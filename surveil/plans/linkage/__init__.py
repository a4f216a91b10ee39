"""Record linkage between the case registry and hospital stays, which share no patient key."""
