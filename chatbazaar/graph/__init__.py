"""Graph analysis of user connections through shared chats and replies.

Chats are modeled as nodes, since linking all members pairwise needs a quadratic number of edges.
"""
