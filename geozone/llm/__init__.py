"""Operations that prepare text for training language models.

Each module holds one operator and the job that applies it to stored tables.
Shared pieces: ``words`` turns Arrow text into arrays of hashed words,
``tables`` keeps intermediate results in the cluster's shared folder,
``links`` groups linked records into components.
"""
