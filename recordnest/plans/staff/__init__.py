"""Staff jobs: profiles with knowledge and interests, and the analytics built on them."""
