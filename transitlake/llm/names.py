"""Personal name reference data for name detection and gender- and script-preserving replacement."""

# Common given names by script and gender. A name's surrogate is chosen from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """Alice Amelia Anna Barbara Camille Carmen Charlotte Chloé Claire Claudia
        Elizabeth Emily Emma Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura
        Linda Lisa Lucía Margaret Maria Marie Mary Monika Olivia Patricia Priya Sabine Sarah Sofia
        Sophie Susan Ursula""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Alejandro Andreas Andrew Antonio Bob Carlos Charles Daniel David
        François George Hans Henry Jacques James Javier John José Joseph Juan Jürgen Klaus Louis
        Lucas Matthew Michael Miguel Mohammed Nicolas Oliver Paul Peter Pierre Richard Robert Stefan
        Thomas William Wolfgang""".split(),
    (
        "Cyrillic",
        "female",
    ): """Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана
        Татьяна""".split(),
    (
        "Cyrillic",
        "male",
    ): """Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел
        Сергей""".split(),
    (
        "Greek",
        "female",
    ): "Αικατερίνη Αναστασία Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics, which indicate that a name follows.
TITLES = """Dr Frau Herr Madame Miss Mlle Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra Господин
    Госпожа Κυρία Κύριος""".split()

# Name suffixes that indicate gender.
GENDER_ENDINGS = (
    """a dóttir ev eva ov ova ová ska ski son а ев ева ин ина ов ова ская ский α ας
    η ης ος ου""".split()
)
